"""Structured Streaming jobs that incrementally update a stored result as files arrive in an input table.

Each job processes all new files, stops, and returns its stored result. Rerun it with the same output directory
to resume from its checkpoint, whether it completed or was interrupted. Reports can arrive months late and must
still be included, so there are no watermarks: results do not depend on arrival order or batch boundaries.
"""
