"""Sources and sinks: input tables, CSV feed folders, stored tables and scratch space."""
