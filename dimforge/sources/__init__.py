"""Sources and sinks: the source manifest, raw readers and layer storage."""

from dimforge.sources.layers import LayerStore, read_table, write_table
from dimforge.sources.manifest import MANIFEST, RAW_SCHEMAS, SourceSpec
from dimforge.sources.raw import read_csv_source, read_raw_tables, read_source
from dimforge.sources.workspace import work_dir

__all__ = [
    "MANIFEST",
    "RAW_SCHEMAS",
    "LayerStore",
    "SourceSpec",
    "read_csv_source",
    "read_raw_tables",
    "read_source",
    "read_table",
    "work_dir",
    "write_table",
]
