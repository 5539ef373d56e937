"""Row-by-row reference implementations of the loads, using Python's own parsers, to validate the Spark jobs."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

from cartmill.datasets import (
    COMMERCE_DATASETS,
    DATASETS,
    DOUBLE,
    FEEDBACK,
    INT,
    SESSIONS,
    STRING,
    Dataset,
)
from tests.support.checks import read_rows

US_TIMESTAMP_FORMATS = ("%m/%d/%Y %H:%M", "%m/%d/%Y")
API_TIMESTAMP_FORMATS = ("%Y-%m-%d %H:%M:%S", *US_TIMESTAMP_FORMATS)
ALL_TIMESTAMP_FORMATS = (*API_TIMESTAMP_FORMATS, "%Y-%m-%d")


@dataclass
class LoadResult:
    report: list[dict] = field(default_factory=list)
    final: list[dict] = field(default_factory=list)
    archive: list[dict] = field(default_factory=list)
    dropped: list[dict] = field(default_factory=list)

    def with_destinations(self) -> list[dict]:
        return [
            {"destination": name, **row}
            for name in ("final", "archive")
            for row in getattr(self, name)
        ]


def parse_value(
    text: str | None,
    kind: str,
    forms: tuple = ALL_TIMESTAMP_FORMATS,
    trim_times: bool = True,
) -> object:
    if text is None or kind == STRING:
        return text
    if kind in (INT, DOUBLE):
        try:
            number = (
                (int if kind == INT else float)(text)
                if text.strip().isascii() and "_" not in text
                else None
            )
        except ValueError:
            return None
        in_range = number is not None and (
            -(2**31) <= number < 2**31 if kind == INT else math.isfinite(number)
        )
        return number if in_range else None
    text = text.strip() if trim_times else text
    for fmt in forms if re.fullmatch(r"\S+( \S+)?", text) else ():
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def cast_record(record: dict, dataset: Dataset, **options) -> dict:
    return {
        column.name: parse_value(record.get(column.name), column.type, **options)
        for column in dataset.fields
    }


def too_long(row: dict, dataset: Dataset) -> list[str]:
    return [
        column.name
        for column in dataset.fields
        if column.limit and len(row[column.name] or "") > column.limit
    ]


def hash_parts(parts: list[str]) -> str:
    return hashlib.md5("|".join(parts).encode()).hexdigest()


def hash_row_key(row: dict, dataset: Dataset, *salt: str) -> str:
    def normalize_value(value: object) -> str:
        if isinstance(value, float):
            decimal_text = f"{Decimal(repr(value)):f}"
            return decimal_text if "." in decimal_text else f"{decimal_text}.0"
        return str(value).strip().lower()

    return hash_parts(
        [
            *(normalize_value(row[name]) if row[name] else "" for name in dataset.key),
            *salt,
        ]
    )


def content_digest(row: dict, dataset: Dataset) -> str:
    return hash_parts([str(row[name]) for name in sorted(dataset.columns)])


def read_csv_files(data_dir: str, dataset: Dataset) -> list[dict]:
    """Return the dataset's files in arrival order, each with ``name``, raw ``records`` and a ``valid`` UTF-8 flag."""
    lines_by_file = defaultdict(list)
    for line in sorted(
        read_rows(data_dir, "csv_lines"), key=lambda row: row["line_id"]
    ):
        lines_by_file[line["file_id"]] += [line["raw_line"]] if line["raw_line"] else []
    files = [
        file
        for file in read_rows(data_dir, "csv_files")
        if file["dataset"] == dataset.name
    ]
    for file in files:
        decoded_lines = [
            line.decode(errors="replace") for line in lines_by_file[file["file_id"]]
        ]
        parsed_rows = [
            next(csv.reader(io.StringIO(text, newline=""))) for text in decoded_lines
        ]
        file["records"] = [
            dict(zip(file["header_line"].split(","), row, strict=False))
            for row in parsed_rows
        ]
        file["valid"] = [text.encode() for text in decoded_lines] == lines_by_file[
            file["file_id"]
        ]
        file["name"] = file["file_path"].rpartition("/")[2]
    return sorted(files, key=lambda row: (row["arrived_at"], row["file_id"]))


def _add_lineage(row: dict, md5_hash: str, file: dict) -> dict:
    return {
        **row,
        "md5_hash": md5_hash,
        "dv_load_timestamp": file["arrived_at"],
        "event_id": file["name"],
    }


def load_csv(data_dir: str, dataset: Dataset) -> LoadResult:
    stored_rows = read_rows(data_dir, dataset.stored_table)
    result = LoadResult()
    loaded_files = {row["event_id"] for row in stored_rows}
    seen_hashes = {hash_row_key(row, dataset) for row in stored_rows}
    for file in read_csv_files(data_dir, dataset):
        rows = [cast_record(record, dataset) for record in file["records"]]
        is_valid = file["valid"] and not any(too_long(row, dataset) for row in rows)
        status = (
            "skipped"
            if file["name"] in loaded_files
            else "loaded" if is_valid else "failed"
        )
        inserted_before = len(result.final)
        archived_before = len(result.archive)
        for row in rows if status == "loaded" else []:
            md5_hash = hash_row_key(row, dataset)
            (result.archive if md5_hash in seen_hashes else result.final).append(
                _add_lineage(row, md5_hash, file)
            )
            seen_hashes.add(md5_hash)
            loaded_files.add(file["name"])
        result.report.append(
            {
                "file_id": file["file_id"],
                "dataset": dataset.name,
                "event_id": file["name"],
                "status": status,
            }
            | {"records": len(rows), "inserted": len(result.final) - inserted_before}
            | {"archived": len(result.archive) - archived_before}
        )
    return result


def load_strict_feedback(data_dir: str) -> LoadResult:
    loaded_files = {
        row["event_id"] for row in read_rows(data_dir, FEEDBACK.stored_table)
    }
    seen_hashes = set()
    result = LoadResult()
    for file in read_csv_files(data_dir, FEEDBACK):
        records = [
            record | {name: record.get(name, "").strip() for name in FEEDBACK.key}
            for record in file["records"]
        ]
        rows = [cast_record(record, FEEDBACK) for record in records]
        scores = [
            text
            for record in records
            if (text := record.get("feedback_score", "").strip())
        ]
        is_valid = None not in [
            parse_value(score, INT) for score in scores
        ] and not any(too_long(row, FEEDBACK) for row in rows)
        for row in rows if is_valid and file["name"] not in loaded_files else []:
            md5_hash = hash_row_key(
                row,
                FEEDBACK,
                file["arrived_at"].isoformat(timespec="microseconds") + "Z",
            )
            if md5_hash not in seen_hashes:
                result.final.append(_add_lineage(row, md5_hash, file))
            elif all(
                archived["feedback_id"] != row["feedback_id"]
                for archived in result.archive
            ):
                result.archive.append(_add_lineage(row, md5_hash, file))
            seen_hashes.add(md5_hash)
            loaded_files.add(file["name"])
    return result


def load_sessions(data_dir: str) -> LoadResult:
    seen_hashes = {
        hash_row_key(row, SESSIONS)
        for row in read_rows(data_dir, SESSIONS.stored_table)
    }
    result = LoadResult()
    for file in read_csv_files(data_dir, SESSIONS):
        rows, file_hashes = [
            cast_record(record, SESSIONS) for record in file["records"]
        ], set()
        for row in (
            rows
            if file["valid"] and not any(too_long(row, SESSIONS) for row in rows)
            else []
        ):
            md5_hash = hash_row_key(row, SESSIONS)
            destination = (
                result.archive
                if md5_hash in file_hashes
                else result.dropped if md5_hash in seen_hashes else result.final
            )
            destination.append(_add_lineage(row, md5_hash, file))
            file_hashes.add(md5_hash)
        seen_hashes |= file_hashes
    return result


def typing_audit(data_dir: str) -> list[dict]:
    audit = []
    for dataset in DATASETS.values():
        records = [
            record
            for file in read_csv_files(data_dir, dataset)
            for record in file["records"]
        ]
        for column in dataset.fields if records else []:
            counts = dict.fromkeys(
                ["missing", "blank", "too_long", "unreadable", "valid"], 0
            )
            for text in (record.get(column.name) for record in records):
                if text is None or not text.strip():
                    counts["missing" if text is None else "blank"] += 1
                elif len(text) > (column.limit or math.inf):
                    counts["too_long"] += 1
                else:
                    counts[
                        (
                            "unreadable"
                            if parse_value(text, column.type) is None
                            else "valid"
                        )
                    ] += 1
            audit.append(
                {
                    "dataset": dataset.name,
                    "column_name": column.name,
                    "records": len(records),
                    **counts,
                }
            )
    return audit


def parse_json_body(body: str | None) -> object:
    """Parse JSON, keeping floats and ``-0`` as strings so Python does not reformat them. Return None if invalid."""
    try:
        return json.loads(
            body or "",
            parse_float=str,
            parse_int=lambda text: text if text == "-0" else int(text),
        )
    except ValueError:
        return None


def stringify_values(record: dict) -> dict:
    return {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in record.items()
        if value is not None
    }


def read_api_fetches(
    data_dir: str, dataset: Dataset, trim_times: bool = False
) -> dict[datetime, dict]:
    """Return typed records grouped and ordered by fetch time, then page ID. Malformed pages map to None."""
    fetches = defaultdict(dict)
    options = {
        "forms": (
            US_TIMESTAMP_FORMATS if dataset.name == "orders" else API_TIMESTAMP_FORMATS
        ),
        "trim_times": trim_times,
    }
    for page in sorted(
        read_rows(data_dir, "api_pages"),
        key=lambda row: (row["fetched_at"], row["page_id"]),
    ):
        if page["dataset"] == dataset.name:
            payload = (
                parse_json_body(page["body"]) if (page["body"] or "").strip() else []
            )
            is_valid = isinstance(payload, list) and all(
                isinstance(record, dict) for record in payload
            )
            rows = (
                [
                    cast_record(stringify_values(record), dataset, **options)
                    for record in payload
                ]
                if is_valid
                else None
            )
            fetches[page["fetched_at"]][page["page_id"]] = rows
    return fetches


def _get_api_key(row: dict, dataset: Dataset) -> tuple:
    return tuple(
        row[name] for name in dataset.key[: 1 if dataset == FEEDBACK else None]
    )


def _find_rejection_reason(
    pages: dict, rows: list[dict], dataset: Dataset
) -> str | None:
    rejection_checks = {
        "broken": None in pages.values(),
        "empty": not rows,
        "null_key": any(None in _get_api_key(row, dataset) for row in rows),
        "too_long": any(too_long(row, dataset) for row in rows),
    }
    return next(
        (reason for reason, applies in rejection_checks.items() if applies), None
    )


def load_api(data_dir: str, dataset: Dataset) -> LoadResult:
    existing_keys = {
        _get_api_key(row, dataset) for row in read_rows(data_dir, dataset.stored_table)
    }
    result = LoadResult()
    for fetched_at, pages in read_api_fetches(data_dir, dataset).items():
        rows = [row for page in pages.values() for row in page or []]
        keys = {_get_api_key(row, dataset) for row in rows}
        key_conflict = (
            "repeated_key"
            if len(keys) < len(rows)
            else "known_key" if keys & existing_keys else None
        )
        status = (
            _find_rejection_reason(pages, rows, dataset) or key_conflict or "loaded"
        )
        if status == "loaded":
            existing_keys |= keys
            result.final += rows
        counts = {"objects": len(rows), "rows_added": len(rows) * (status == "loaded")}
        result.report.append(
            {
                "dataset": dataset.name,
                "fetched_at": fetched_at,
                "status": status,
                **counts,
            }
        )
    return result


def load_api_by_content(data_dir: str, dataset: Dataset) -> LoadResult:
    stored_rows = read_rows(data_dir, dataset.stored_table)
    result = LoadResult()
    existing_keys = {_get_api_key(row, dataset) for row in stored_rows}
    existing_hashes = {content_digest(row, dataset) for row in stored_rows}
    for fetched_at, pages in read_api_fetches(
        data_dir, dataset, trim_times=dataset == FEEDBACK
    ).items():
        rows = [row for page in pages.values() for row in page or []]
        for row in [] if _find_rejection_reason(pages, rows, dataset) else rows:
            key, md5_hash = _get_api_key(row, dataset), content_digest(row, dataset)
            output_row = {**row, "md5_hash": md5_hash, "dv_load_timestamp": fetched_at}
            if md5_hash in existing_hashes:
                result.archive += [output_row] * all(
                    _get_api_key(archived, dataset) != key
                    for archived in result.archive
                )
            elif key in existing_keys:
                result.dropped += [output_row] * all(
                    dropped["md5_hash"] != md5_hash for dropped in result.dropped
                )
            else:
                result.final.append(output_row)
                existing_keys.add(key)
                existing_hashes.add(md5_hash)
    return result


def constraint_violations(data_dir: str) -> list[dict]:
    violations = []
    for dataset in COMMERCE_DATASETS:
        existing_keys = {
            _get_api_key(row, dataset)
            for row in read_rows(data_dir, dataset.stored_table)
        }
        for pages in read_api_fetches(data_dir, dataset).values():
            key_counts = Counter(
                _get_api_key(row, dataset)
                for page in pages.values()
                for row in page or []
            )
            for page_id, page in pages.items():
                violations += [(dataset.name, page_id, 0, "broken", "")] * (
                    page is None
                )
                for object_no, row in enumerate(page or [], 1):
                    key = _get_api_key(row, dataset)
                    rules = [
                        ("null_key", name)
                        for name, value in zip(dataset.key, key, strict=False)
                        if value is None
                    ]
                    if not rules:
                        rules = [("repeated_key", "")] * (key_counts[key] > 1) + [
                            ("known_key", "")
                        ] * (key in existing_keys)
                    rules += [("too_long", name) for name in too_long(row, dataset)]
                    violations += [
                        (dataset.name, page_id, object_no, *rule) for rule in rules
                    ]
    return [
        dict(
            zip(
                ["dataset", "page_id", "object_no", "rule", "column_name"],
                violation,
                strict=True,
            )
        )
        for violation in violations
    ]


def count_duplicate_visits(visits: list[dict]) -> list[dict]:
    ids_by_hash = defaultdict(list)
    for visit in visits:
        ids_by_hash[hash_row_key(visit, SESSIONS)].append(visit["session_id"])
    return [
        {"md5_hash": md5_hash, "first_session_id": min(ids), "repeats": len(ids) - 1}
        for md5_hash, ids in ids_by_hash.items()
    ]
