"""Row-level building blocks: column expressions and their Arrow batch helpers."""
