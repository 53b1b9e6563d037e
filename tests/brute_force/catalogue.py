"""Reference implementations for the video catalogue and the feed of plays and scores."""

import json
import re
from collections import Counter
from datetime import date, timedelta
from types import SimpleNamespace

from tests.brute_force import polling
from tests.brute_force.basics import (
    NOW,
    group_by,
    mean,
    get_member_text,
    number,
    parse,
    parse_compact_date,
    whole,
)


def _parse_plays(tables):
    for row in tables.feed_lines:
        record = parse(row.line)
        if get_member_text(record, "output") == "plays":
            play = SimpleNamespace(
                line_id=row.line_id,
                received_at=row.received_at,
                video_id=get_member_text(record, "video_id"),
                pday=parse_compact_date(get_member_text(record, "pday")),
                platform=get_member_text(record, "platform"),
                plays=whole(get_member_text(record, "plays")),
                seconds=whole(get_member_text(record, "seconds")),
                ads_shown=whole(get_member_text(record.get("ads"), "shown")),
            )
            is_complete = None not in (
                play.video_id,
                play.pday,
                play.plays,
                play.seconds,
            )
            if is_complete and play.plays >= 0 and play.seconds >= 0:
                yield play


def _totals(plays):
    video_ids = {play.video_id for play in plays}
    return (
        sum(play.plays for play in plays),
        sum(play.seconds for play in plays),
        len(video_ids),
    )


def _albums_by_video_id(tables):
    albums = {album.album_id: album for album in tables.albums}
    return {
        v.video_id: albums[v.album_id] for v in tables.videos if v.album_id in albums
    }


def _rank_videos(plays):
    totals = {
        video_id: _totals(group)[0]
        for video_id, group in group_by(plays, lambda p: p.video_id).items()
    }
    return sorted(totals.items(), key=lambda item: (-item[1], item[0]))


def json_sql_sink_job(tables):
    return [tuple(vars(play).values()) for play in _parse_plays(tables)]


def video_dict_sync_job(tables):
    albums = _albums_by_video_id(tables)
    for v in tables.videos:
        if v.state == "online":
            album = albums.get(v.video_id, SimpleNamespace(title=None, category=None))
            video_fields = (
                v.video_id,
                v.album_id,
                v.title,
                v.episode,
                v.duration_s,
                v.released_on,
            )
            yield *video_fields, v.updated_at, album.title, album.category


def album_dict_sync_job(tables):
    online_by_album = group_by(
        (v for v in tables.videos if v.state == "online"), lambda v: v.album_id
    )
    for a in tables.albums:
        videos = online_by_album[a.album_id]
        episodes = {video.episode for video in videos} - {None}
        seconds = sum(max(video.duration_s or 0, 0) for video in videos)
        latest_release = max(
            {video.released_on for video in videos} - {None}, default=None
        )
        stats = (
            len(videos),
            len(episodes),
            max(episodes, default=None),
            seconds,
            latest_release,
        )
        yield a.album_id, a.title, a.category, a.area, a.price, *stats


def configured_job_launch(tables):
    jobs = {
        polling.flat_poll_job: tables.endpoints,
        video_dict_sync_job: tables.videos,
        album_dict_sync_job: tables.albums,
    }
    completed = [
        (job.__name__, "done", len(rows), len(list(job(tables))))
        for job, rows in jobs.items()
    ]
    return [*completed, ("no_target", "refused", None, None)]


def rows_to_json(tables):
    for video in tables.videos:
        document = {
            name: value for name, value in vars(video).items() if value is not None
        }
        if video.updated_at:
            timestamp = video.updated_at.isoformat(timespec="milliseconds")
            document["updated_at"] = timestamp.replace("+00:00", "Z")
        compact_json = json.dumps(
            document, ensure_ascii=False, separators=(",", ":"), default=str
        )
        yield video.video_id, compact_json


def sink_save_modes(tables):
    new_ids = {
        v.video_id for v in tables.videos if v.updated_at and v.updated_at.year >= 2024
    }
    old_ids = {video.video_id for video in tables.videos} - new_ids
    ids_by_mode = {
        "Append": old_ids | new_ids,
        "Overwrite": new_ids,
        "Ignore": old_ids,
        "ErrorIfExists": old_ids,
    }
    for mode, ids in ids_by_mode.items():
        id_range = (min(ids), max(ids)) if ids else (None, None)
        yield mode, len(ids), *id_range, mode == "ErrorIfExists"


def sql_changed_videos(tables):
    for v in tables.videos:
        if (
            v.updated_at
            and NOW - timedelta(days=7) <= v.updated_at < NOW
            and v.state != "review"
        ):
            yield v.video_id, v.album_id, v.title, v.state, v.updated_at


def sql_inferred_feed_volume(tables):
    object_rows = (
        row for row in tables.feed_lines if isinstance(parse(row.line), dict)
    )
    for output, rows in group_by(
        object_rows, lambda row: get_member_text(parse(row.line), "output")
    ).items():
        video_ids = {get_member_text(parse(row.line), "video_id") for row in rows} - {
            None
        }
        yield output, len(rows), len(video_ids), max(row.received_at for row in rows)


def sql_user_statement(tables):
    albums = _albums_by_video_id(tables)
    matched_plays = (play for play in _parse_plays(tables) if play.video_id in albums)
    for key, group in group_by(
        matched_plays, lambda p: (albums[p.video_id].area, p.platform)
    ).items():
        yield *key, *_totals(group)[::2]


def sql_category_daily_plays(tables):
    albums = _albums_by_video_id(tables)
    matched_plays = (play for play in _parse_plays(tables) if play.video_id in albums)
    for key, group in group_by(
        matched_plays, lambda p: (p.pday, albums[p.video_id].category)
    ).items():
        plays, seconds, video_count = _totals(group)
        yield *key, plays, seconds, video_count, seconds / plays if plays else None


def sql_catalogue_gaps(tables):
    played_ids = {play.video_id for play in _parse_plays(tables)}
    album_ids = {None, *(album.album_id for album in tables.albums)}
    for video in tables.videos:
        if (video.state == "online") != (video.video_id in played_ids):
            yield (
                "unplayed" if video.state == "online" else "played_not_online"
            ), video.video_id
        if video.album_id not in album_ids:
            yield "unknown_album", video.video_id
    yield from (
        ("unknown_video", id_)
        for id_ in played_ids - {v.video_id for v in tables.videos}
    )


def sql_plays_cube(tables):
    grains = {
        "day_platform": lambda play: (play.pday, play.platform),
        "day": lambda play: (play.pday, None),
        "platform": lambda play: (None, play.platform),
        "total": lambda play: (None, None),
    }
    for grain, key_func in grains.items():
        for key, group in group_by(_parse_plays(tables), key_func).items():
            yield grain, *key, len(group), *_totals(group)


def sql_trailing_plays(tables):
    for video_id, plays in group_by(
        _parse_plays(tables), lambda play: play.video_id
    ).items():
        daily_totals = {
            day: _totals(group)[0]
            for day, group in group_by(plays, lambda p: p.pday).items()
        }
        for day, total in daily_totals.items():
            prior_days = sorted(d for d in daily_totals if d < day)
            total_7d = total + sum(
                daily_totals[d] for d in prior_days if (day - d).days < 7
            )
            cumulative = total + sum(daily_totals[d] for d in prior_days)
            yield video_id, day, total, total_7d, cumulative, (
                total - daily_totals[prior_days[-1]] if prior_days else None
            )


def sql_top_videos(tables):
    titles = {video.video_id: video.title for video in tables.videos}
    for day, plays in group_by(_parse_plays(tables), lambda play: play.pday).items():
        for rank, (video_id, total) in enumerate(_rank_videos(plays)[:10], 1):
            yield day, rank, video_id, total, titles.get(video_id)


def sql_weekly_turnover(tables):
    previous, current = (
        {
            (p.video_id, p.platform)
            for p in _parse_plays(tables)
            if 0 <= (p.pday - start).days < 7
        }
        for start in (date(2024, 1, 18), date(2024, 1, 25))
    )
    pairs_by_status = {
        "stayed": previous & current,
        "dropped": previous - current,
        "appeared": current - previous,
    }
    return [
        (*pair, status) for status, pairs in pairs_by_status.items() for pair in pairs
    ]


def sql_video_labels(tables):
    for video in tables.videos:
        title = re.sub("[ \t\r\n]+", " ", video.title or "").strip(" ") or "untitled"
        duration_fields = (None, None)
        release_fields = (None, None)
        if (seconds := video.duration_s or 0) > 0:
            runtime = f"{seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}"
            duration_fields = ((seconds + 59) // 60, runtime)
        if day := video.released_on:
            release_fields = (
                day - timedelta(days=day.weekday()),
                (NOW.date() - day).days,
            )
        yield video.video_id, title, len(title), *duration_fields, *release_fields


def sql_tag_renditions(tables):
    rows = []
    for video in tables.videos:
        attrs = parse(video.attrs)
        renditions = attrs.get("renditions") if isinstance(attrs, dict) else None
        for tag in {tag.strip(" ").lower() for tag in (video.tags or "").split(",")} - {
            ""
        }:
            for rendition in renditions if isinstance(renditions, list) else ():
                quality = get_member_text(rendition, "quality")
                kbps = whole(get_member_text(rendition, "kbps"))
                if None not in (quality, kbps):
                    rows.append((tag, quality, video.video_id, kbps))
    for key, group in group_by(rows, lambda row: row[:2]).items():
        bitrates = [row[3] for row in group]
        yield *key, len({row[2] for row in group}), len(group), max(bitrates), mean(
            bitrates
        )


def sql_chained_album_share(tables):
    albums = _albums_by_video_id(tables)
    matched_plays = (play for play in _parse_plays(tables) if play.video_id in albums)
    for category, plays in group_by(
        matched_plays, lambda play: albums[play.video_id].category
    ).items():
        by_album = group_by(plays, lambda play: albums[play.video_id].album_id)
        totals = {album_id: _totals(group)[0] for album_id, group in by_album.items()}
        for album_id, total in totals.items():
            share = total / sum(totals.values()) if sum(totals.values()) else None
            rank = 1 + sum(other > total for other in totals.values())
            yield album_id, category, total, _rank_videos(by_album[album_id])[0][
                0
            ], share, rank


def stream_route_records(tables):
    def route(row):
        record = parse(row.line)
        output = get_member_text(record, "output")
        day = parse_compact_date(get_member_text(record, "pday"))
        if not isinstance(record, dict):
            return "not_object", None, None
        if not output or not day:
            return "bad_day" if output else "no_output", None, None
        return "stored", output, day

    for key, rows in group_by(tables.feed_lines, route).items():
        yield *key, len(rows), max(row.received_at for row in rows)


def stream_score_upsert(tables):
    snapshots = []
    for row in tables.feed_lines:
        record = parse(row.line)
        day = parse_compact_date(get_member_text(record, "pday"))
        score = number(get_member_text(record, "score"))
        snapshot = (get_member_text(record, "video_id"), day, row.line_id, score)
        if get_member_text(record, "output") == "scores" and None not in snapshot:
            snapshots.append((*snapshot, whole(get_member_text(record, "votes"))))
    return [
        max(group)
        for group in group_by(snapshots, lambda snapshot: snapshot[0]).values()
    ]


def exact_video_reach(tables):
    plays = list(_parse_plays(tables))
    for day, record_count in Counter(play.pday for play in plays).items():
        distinct_counts = (
            len({p.video_id for p in plays if 0 <= (day - p.pday).days < n})
            for n in (1, 7)
        )
        yield day, record_count, *distinct_counts
