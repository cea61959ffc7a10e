"""Schemas of the input tables and of the intermediate files passed between pipeline stages.

A schema is an ordered mapping from column name to Spark SQL type.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

PAGES: Schema = {
    "page_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "html": "string",
}

RAW_ADS: Schema = {
    "row_id": "bigint",
    "price": "string",
    "city": "string",
    "state": "string",
    "alt_loc": "string",
    "date": "string",
    "title": "string",
    "body": "string",
    "condition": "string",
    "cylinders": "string",
    "drive": "string",
    "fuel": "string",
    "odometer": "double",
    "size": "string",
    "title_status": "string",
    "transmission": "string",
    "type": "string",
    "color": "string",
}

EXTRACTED_ADS: Schema = {**RAW_ADS, "odometer": "string"}

CLEANED_ADS: Schema = {
    **RAW_ADS,
    "price": "bigint",
    "date": "date",
    "time": "string",
    "year": "int",
    "make": "string",
    "model": "string",
}

FINAL_ADS: Schema = {
    "row_id": "bigint",
    "price": "bigint",
    "year": "int",
    "make": "string",
    "model": "string",
    "odometer": "int",
    "title_status": "string",
    "condition": "string",
    "type": "string",
    "size": "string",
    "drive": "string",
    "cylinders": "string",
    "fuel": "string",
    "transmission": "string",
    "color": "string",
    "city": "string",
    "state": "string",
    "date": "date",
    "posting_hour": "int",
    "posting_min": "int",
}

CATALOG: Schema = {
    "make_pos": "int",
    "make": "string",
    "model_pos": "int",
    "model": "string",
}

FUEL_ECONOMY: Schema = {
    "row_id": "bigint",
    "make": "string",
    "model": "string",
    "year": "int",
    "config": "string",
    "mpg": "int",
}

CSV_EXPORTS: Schema = {
    "file_id": "bigint",
    "file_name": "string",
    "kind": "string",
    "loaded_at": "timestamp_ntz",
    "content": "string",
}

TABLES: Mapping[str, Schema] = {
    "directory_pages": PAGES,
    "result_pages": PAGES,
    "ad_pages": PAGES,
    "menu_pages": PAGES,
    "fuel_pages": PAGES,
    "csv_exports": CSV_EXPORTS,
    "raw_ads": {**RAW_ADS, "loaded_at": "timestamp_ntz"},
    "archived_ads": CLEANED_ADS,
    "vehicle_catalog": CATALOG,
    "fuel_ratings": FUEL_ECONOMY,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
