"""DataFrame -> DataFrame steps: pages, cards, captures, monitoring reports and snapshot history."""
