"""Sources and sinks: feeds, event exports, the headline log and stored tables."""
