"""Read the source defined in a spec's `source` section into a DataFrame."""

from loadbay.sources.registry import read_source, register_source
from loadbay.sources.secrets import Secrets

__all__ = ["Secrets", "read_source", "register_source"]
