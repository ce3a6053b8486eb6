"""Reading marketplace tables and writing versioned snapshots."""

from verdant.sources.tables import (
    TABLES, declared_schema, read_table, read_tables, read_declared,
)
from verdant.sources.storage import (
    work_root, write_snapshot, write_version, publish_version, published_version, published_versions,
    new_version_dir, update_dataset,
)
