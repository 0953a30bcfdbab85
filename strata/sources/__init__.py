"""Raw extracts in, warehouse tables out."""

from strata.sources.extracts import (
    Sources,
    read_csv_extract,
    row_text,
    writable_unquoted,
    write_csv_extract,
)
from strata.sources.storage import checkpoint_root, ensure_checkpoint_dir, run_folder
from strata.sources.warehouse import LAYERS, Warehouse

__all__ = [
    "LAYERS",
    "Sources",
    "Warehouse",
    "checkpoint_root",
    "ensure_checkpoint_dir",
    "read_csv_extract",
    "row_text",
    "run_folder",
    "writable_unquoted",
    "write_csv_extract",
]
