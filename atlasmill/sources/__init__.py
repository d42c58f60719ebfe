"""Sources and sinks: input tables, landed JSON, published versions, catalogs and databases."""
