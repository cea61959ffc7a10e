"""Character-by-character reference parser for the CSV exports."""

import re

from forecourt.schemas import FUEL_ECONOMY, RAW_ADS

_FIELDS = {
    "ads": [*list(RAW_ADS)[:9], None, *list(RAW_ADS)[9:]],
    "fuel": list(FUEL_ECONOMY),
}
_NULL_TOKENS = {"", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan"}


def split_records(content):
    """Split CSV content into a list of fields per record, with None for a record that has an unterminated quote."""
    records = []
    fields = [""]
    state = "start"
    is_blank = True
    for char in [*re.findall(r"(?s)\r\n|.", content or ""), "\n"]:
        if state == "quoted":
            state = "closing" if char == '"' else state
            fields[-1] += char * (char != '"')
        elif char == '"' and state != "plain":
            fields[-1] += char * (state == "closing")
            state, is_blank = "quoted", False
        elif char == ",":
            fields = [*fields, ""]
            state = "start"
            is_blank = False
        elif char in ("\n", "\r\n"):
            records += [] if is_blank else [fields]
            fields, state, is_blank = [""], "start", True
        else:
            fields[-1] += char
            state, is_blank = "plain", False
    return records + [None] * (state == "quoted")


def cast_field(name, text):
    number = re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip()) and float(text)
    if name == "row_id":
        return int(text)
    if name == "odometer":
        return number
    if name in ("year", "mpg"):
        return (
            int(number)
            if number is not None and -(2**31) <= int(number) < 2**31
            else None
        )
    return None if text in _NULL_TOKENS else text


def validate_file(file):
    """Return the file with its ``status``, valid and invalid record counts, and valid records as typed ``rows``."""
    records = split_records(file["content"])
    columns = _FIELDS.get(file["kind"], [])
    has_header = columns and records[:1] == [["", *map(str, range(len(columns) - 1))]]
    data_records = records[1:] if has_header else []
    complete_records = [
        fields for fields in data_records if fields and len(fields) == len(columns)
    ]
    valid_records = [
        fields for fields in complete_records if re.fullmatch("[0-9]{1,18}", fields[0])
    ]
    return file | {
        "status": "ok" if has_header else "bad_header" if records else "empty",
        "good_records": len(valid_records),
        "bad_records": len(data_records) - len(valid_records),
        "rows": [
            file
            | {
                name: cast_field(name, text)
                for name, text in zip(columns, fields)
                if name
            }
            for fields in valid_records
        ],
    }


def scan(files, kind):
    """Return the valid records from all files of the given kind, ordered by file id."""
    sorted_files = sorted(files, key=lambda file: file["file_id"])
    return [
        row
        for file in sorted_files
        if file["kind"] == kind
        for row in validate_file(file)["rows"]
    ]


def is_redelivered(file, files):
    duplicates = [
        other
        for other in files
        if (other["file_name"], other["content"])
        == (file["file_name"], file["content"])
    ]
    return file["content"] is not None and any(
        other["file_id"] < file["file_id"] for other in duplicates
    )
