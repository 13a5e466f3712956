"""Sources and sinks: declared-schema table reads, file inputs and published outputs."""

from promolens.sources.tables import SchemaMismatch, Tables, conform, load_table

__all__ = ["SchemaMismatch", "Tables", "conform", "load_table"]
