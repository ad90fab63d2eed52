"""Sources and sinks: declared-schema readers of the raw tables, the order feed
as it stood at a given time, and the Parquet tables the warehouse writes."""

from starkeep.sources.storage import (
    append_table,
    conform_schema,
    empty_frame,
    materialize,
    new_work_folder,
    publish_rows,
    read_table,
    shared_folder,
    stage_rows,
    try_read_table,
    write_table,
)
from starkeep.sources.tables import (
    SOURCE_SCHEMAS,
    Sources,
    arrived_by,
    extract_rows,
    online,
    orders_as_of,
    read_source,
)

__all__ = [
    "SOURCE_SCHEMAS",
    "Sources",
    "append_table",
    "conform_schema",
    "arrived_by",
    "empty_frame",
    "extract_rows",
    "materialize",
    "new_work_folder",
    "online",
    "publish_rows",
    "orders_as_of",
    "read_source",
    "read_table",
    "shared_folder",
    "stage_rows",
    "try_read_table",
    "write_table",
]
