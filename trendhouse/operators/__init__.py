"""DataFrame -> DataFrame operators; no operator writes or collects."""
