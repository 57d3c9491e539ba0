"""DataFrame -> DataFrame operators that compose into the jobs in ``plans``."""
