"""DataFrame -> DataFrame building blocks of the warehouse jobs and queries."""
