"""The roster feed: polled JSON responses listing the people aboard each spacecraft."""
