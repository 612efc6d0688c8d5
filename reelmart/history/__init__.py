"""State persisted between runs: snapshots, logs and incrementally maintained tables."""
