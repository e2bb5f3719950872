"""Sources and sinks: input tables, the warehouse store, CSV feeds and JDBC."""
