"""Fake connector data sources backed by a local directory instead of a server."""

import json
import sys
import uuid
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from pollwright.sources.stores import TopicStore

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def install_fake_connectors(spark, monkeypatch) -> None:
    """Register both fake data sources in place of the real connectors."""
    for source in (FakeDocumentSource, FakeTopicSource):
        spark.dataSource.register(source)
    monkeypatch.setattr(TopicStore, "CONNECTOR", FakeTopicSource.name())


class FakeDocumentSource(DataSource, DataSourceReader, DataSourceWriter):
    """Fake Elasticsearch connector with dynamic mapping that stores one file per document."""

    @classmethod
    def name(cls):
        return "es"

    def documents(self):
        return [
            json.loads(file.read_text())
            for file in Path(self.options["es.resource"]).iterdir()
        ]

    def schema(self):
        types = {"id": "string"}
        for document in self.documents():
            types |= {
                k: "bigint" if type(v) is int else "string" for k, v in document.items()
            }
        return ", ".join(f"{name} {data_type}" for name, data_type in types.items())

    def reader(self, schema):
        self.fields = schema.names
        return self

    def writer(self, schema, overwrite):
        return self

    def read(self, partition):
        return (tuple(map(document.get, self.fields)) for document in self.documents())

    def write(self, iterator):
        assert self.options["es.nodes"] == "h:9200"
        operation = self.options["es.write.operation"]
        for row in iterator:
            file = Path(
                self.options["es.resource"],
                row[self.options["es.mapping.id"]].encode().hex(),
            )
            if operation == "delete":
                file.unlink(missing_ok=True)
                continue
            stored = (
                json.loads(file.read_text())
                if operation == "upsert" and file.exists()
                else {}
            )
            fields = (stored | row.asDict()).items()
            file.write_text(
                json.dumps({name: value for name, value in fields if value is not None})
            )
        return WriterCommitMessage()


class FakeTopicSource(DataSource, DataSourceWriter, SimpleDataSourceStreamReader):
    """Fake Kafka connector with one file per message. Readers default to the latest offset."""

    @classmethod
    def name(cls):
        return "topic_folder"

    def schema(self):
        return "value binary"

    def writer(self, schema, overwrite):
        return self

    def simpleStreamReader(self, schema):
        return self

    def folder(self, option):
        return Path(self.options["kafka.bootstrap.servers"], self.options[option])

    def write(self, iterator):
        for row in iterator:
            (self.folder("topic") / uuid.uuid4().hex).write_text(row.value)
        return WriterCommitMessage()

    def initialOffset(self):
        is_earliest = self.options.get("startingOffsets") == "earliest"
        return {"seen": [] if is_earliest else self.read({"seen": []})[1]["seen"]}

    def read(self, start):
        end = {"seen": sorted(file.name for file in self.folder("subscribe").iterdir())}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        names = set(end["seen"]) - set(start["seen"])
        return iter(
            [((self.folder("subscribe") / name).read_bytes(),) for name in names]
        )
