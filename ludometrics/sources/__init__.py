"""Sources and sinks: catalog exports, report text files, JSON documents."""
