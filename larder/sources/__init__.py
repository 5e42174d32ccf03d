"""Sources and sinks: exports, stored tables, events, notifications and the catalog."""
