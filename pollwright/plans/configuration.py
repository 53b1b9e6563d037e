"""Load and validate job definitions from JSON.

A configuration has ``jobs``, each with a list of ``steps``, and may have ``settings`` and shared
step lists called ``fragments``. A step is ``{"name": ..., "params": {...}, "view": ...}`` or
``{"include": <fragment>}``; with ``"materialize": true`` its result is computed once for all
downstream steps. ``${setting}`` and ``${job}`` are interpolated into all parameters except SQL,
which receives settings as bound parameters. ``sql_file`` is relative to the configuration file.
"""

import inspect
import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pollwright.errors import ConfigurationError, MissingParameter
from pollwright.plans.job import Job, Stage
from pollwright.plans.steps import STEP_REGISTRY, ReadStream, Source

DEFINITIONS_DIR = Path(__file__).parent / "definitions"

_SETTING_REFERENCE_REGEX = re.compile(r"\$\{(\w+)\}")


class JobDefinitionError(ConfigurationError):
    """Raised for an invalid job definition; the message identifies the job, step and error."""


@dataclass(frozen=True)
class Configuration:
    """Job definitions and the settings to interpolate into them."""

    jobs: Mapping[str, Mapping[str, Any]]
    settings: Mapping[str, Any] = field(default_factory=dict)
    fragments: Mapping[str, Sequence[dict]] = field(default_factory=dict)
    folder: Path = Path()

    @classmethod
    def load(cls, path: str | Path, /, **overrides: Any) -> "Configuration":
        """Load a configuration file; ``overrides`` take precedence over its settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        settings = {**config.get("settings", {}), **overrides}
        return cls(
            config.get("jobs", {}),
            settings,
            config.get("fragments", {}),
            Path(path).parent,
        )

    def job(self, name: str, *extra_steps: dict) -> Job:
        """Build a job and validate all its parameters without reading or writing any data."""
        if name not in self.jobs:
            raise JobDefinitionError(f"job '{name}' is not defined")
        settings = {**self.settings, "job": name}
        steps = [*self.jobs[name].get("steps", ()), *extra_steps]
        stages = []
        for step in _expand_includes(name, steps, self.fragments):
            try:
                stages.append(self._stage(step, settings, is_first=not stages))
            except (ConfigurationError, TypeError, OSError) as exc:
                location = f"job '{name}', step {len(stages) + 1} ({step.get('name')})"
                raise JobDefinitionError(f"{location}: {exc}") from exc
        if not stages or not isinstance(stages[0].step, Source):
            raise JobDefinitionError(f"job '{name}' names no source as its first step")
        return Job(name, stages, settings)

    def _stage(self, step: dict, settings: Mapping[str, Any], is_first: bool) -> Stage:
        if step.get("name") not in STEP_REGISTRY:
            raise ConfigurationError(
                f"unknown step, expected one of {', '.join(STEP_REGISTRY)}"
            )
        step_cls = STEP_REGISTRY[step["name"]]
        if step_cls is ReadStream and not is_first:
            raise ConfigurationError("only the first step can read a stream")
        params = {
            name: value if name == "sql" else _interpolate_settings(value, settings)
            for name, value in step.get("params", {}).items()
        }
        if "sql_file" in params:
            params["sql"] = (self.folder / params.pop("sql_file")).read_text(
                encoding="utf-8"
            )
        for name, param in inspect.signature(step_cls).parameters.items():
            is_required = (
                param.default is param.empty and param.kind != param.VAR_KEYWORD
            )
            if is_required and not params.get(name):
                raise MissingParameter(name)
        return Stage(
            step_cls(**params), step.get("view"), step.get("materialize", False)
        )


def _expand_includes(
    job_name: str, steps: Sequence[dict], fragments: Mapping[str, Any]
) -> Iterator[dict]:
    for step in steps:
        name = step.get("include")
        if name is None:
            yield step
        elif name in fragments:
            remaining_fragments = {
                key: fragment for key, fragment in fragments.items() if key != name
            }
            yield from _expand_includes(job_name, fragments[name], remaining_fragments)
        else:
            raise JobDefinitionError(
                f"job '{job_name}' includes '{name}', which is unknown or includes itself"
            )


def _interpolate_settings(value: Any, settings: Mapping[str, Any]) -> Any:
    """Interpolate settings recursively; a standalone ``${setting}`` keeps the setting's type."""

    def resolve_setting(match: re.Match) -> Any:
        if match[1] not in settings:
            raise ConfigurationError(f"missing setting '{match[1]}'")
        return settings[match[1]]

    if isinstance(value, dict):
        return {
            name: _interpolate_settings(item, settings) for name, item in value.items()
        }
    if isinstance(value, list):
        return [_interpolate_settings(item, settings) for item in value]
    if not isinstance(value, str):
        return value
    full_match = _SETTING_REFERENCE_REGEX.fullmatch(value)
    return (
        resolve_setting(full_match)
        if full_match
        else _SETTING_REFERENCE_REGEX.sub(
            lambda match: str(resolve_setting(match)), value
        )
    )
