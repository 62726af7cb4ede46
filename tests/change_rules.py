"""Pure-Python, row-by-row reference implementation of change record validation and merging."""

import re
from datetime import date
from decimal import Decimal

from keepbook.sources.schemas import CHANGE_TARGETS, TABLE_SPECS
from tests.rows import read_rows

INTEGER_BIT_WIDTHS = {"smallint": 16, "int": 32, "bigint": 64}
DELIVERY_SPECS = {spec.name: spec.as_delivered() for spec in CHANGE_TARGETS}


def validate_records(data_dir: str) -> list[dict]:
    """Return all records, oldest first, each with its ``verdict`` and, if valid, parsed ``row``."""
    reference_keys = {
        "customer_id": {row["customer_id"] for row in read_rows(data_dir, "customers")},
        "plan_id": {row["plan_id"] for row in read_rows(data_dir, "price_plans")},
    }
    records = read_rows(data_dir, "csv_records")
    for record in records:
        record["verdict"], record["row"] = _validate_record(record, reference_keys)
    return sorted(
        records, key=lambda record: (record["delivered_on"], record["record_id"])
    )


def get_valid_records(data_dir: str, table: str) -> list[dict]:
    """Return the valid change records for a table, oldest first."""
    records = validate_records(data_dir)
    return [r for r in records if r["target_table"] == table and r["verdict"] == "ok"]


def merged_rows(data_dir: str, table: str) -> list[dict]:
    """Return a table's rows, with ``source_record_id``, after upserting its valid records."""
    spec = TABLE_SPECS[table]
    versions = [row | {"source_record_id": None} for row in read_rows(data_dir, table)]
    for record in get_valid_records(data_dir, table):
        load_metadata = (
            {"loaded_on": record["delivered_on"]} if "loaded_on" in spec.columns else {}
        )
        versions.append(
            record["row"] | load_metadata | {"source_record_id": record["record_id"]}
        )
    return list(
        {tuple(row[name] for name in spec.key): row for row in versions}.values()
    )


def _validate_record(
    record: dict, reference_keys: dict[str, set]
) -> tuple[str, dict | None]:
    spec = DELIVERY_SPECS.get(record["target_table"])
    text = record["record_text"]
    if spec is None:
        return "unknown_table", None
    if text == ",".join(spec.columns):
        return "header", None
    raw_values = None if text is None else _split_csv_record(text)
    if raw_values is None or len(raw_values) != len(spec.fields):
        return "malformed", None
    try:
        row = {
            field.name: _parse_value(text, field.type)
            for field, text in zip(spec.fields, raw_values)
        }
    except ValueError:
        return "bad_type", None
    if any(row[field.name] is None and not field.nullable for field in spec.fields):
        return "missing_value", None
    if any(f.allowed and row[f.name] not in (None, *f.allowed) for f in spec.fields):
        return "not_allowed", None
    if any(row[column] not in reference_keys[column] for column in spec.references):
        return "unknown_reference", None
    return "ok", row


def _split_csv_record(text: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in text:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" else fields


def _parse_value(text: str, dtype: str):
    if text == "" or dtype == "string":
        return text or None
    if dtype == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return date.fromisoformat(text)
    if dtype in INTEGER_BIT_WIDTHS and re.fullmatch(r"-?\d+", text, re.ASCII):
        if (
            -(2 ** (INTEGER_BIT_WIDTHS[dtype] - 1))
            <= int(text)
            < 2 ** (INTEGER_BIT_WIDTHS[dtype] - 1)
        ):
            return int(text)
    if dtype.startswith("decimal") and re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        precision, scale = map(int, re.findall(r"\d+", dtype))
        if len(text.partition(".")[2]) <= scale and abs(Decimal(text)) < 10 ** (
            precision - scale
        ):
            return Decimal(text)
    raise ValueError(f"{text!r} is no {dtype}")
