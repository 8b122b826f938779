"""Sales report metrics computed directly from the exports, without cleaning or deduplication."""
