"""Jobs that write their results: weather table refreshes, exports and merges."""
