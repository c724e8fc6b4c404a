"""DataFrame -> DataFrame operators: flattening, dimension records, purge,
schema inference, views, audits, comparisons and reports."""
