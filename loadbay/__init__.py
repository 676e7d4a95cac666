"""Declarative data loading for Spark: ingest a source, validate it, transform it, and publish it to a table."""

from loadbay.errors import LoadError
from loadbay.plans.backlog import Backlog
from loadbay.plans.changed_files import load_changed_files
from loadbay.plans.ledger import Ledger
from loadbay.plans.load import Load
from loadbay.plans.spec import LoadSpec
from loadbay.plans.spec_folder import SpecRunner, SpecsFailedError, read_spec_folder
from loadbay.sources import Secrets, read_source, register_source
from loadbay.tables import Table, Warehouse

__all__ = [
    "Backlog",
    "Ledger",
    "Load",
    "LoadError",
    "LoadSpec",
    "Secrets",
    "SpecRunner",
    "SpecsFailedError",
    "Table",
    "Warehouse",
    "load_changed_files",
    "read_source",
    "read_spec_folder",
    "register_source",
]
