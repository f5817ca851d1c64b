"""Readers for the raw inputs: tables, CSV files, label files, arrival files."""

from starmart.sources.arrival_files import (
    ingest_arrival_files,
    read_arrival_parquet,
    read_arrival_sas,
    type_arrivals,
)
from starmart.sources.files import scan_csv, scan_csv_delimited, scan_text_lines
from starmart.sources.labels import decode_label_lists, list_codes, port_labels
from starmart.sources.tables import read_inputs, read_table, require_columns

__all__ = [
    "decode_label_lists",
    "ingest_arrival_files",
    "list_codes",
    "port_labels",
    "read_arrival_parquet",
    "read_arrival_sas",
    "read_inputs",
    "read_table",
    "require_columns",
    "scan_csv",
    "scan_csv_delimited",
    "scan_text_lines",
    "type_arrivals",
]
