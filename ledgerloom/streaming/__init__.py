"""Structured Streaming refresh jobs.

Each job reads a landing folder of Parquet drops as a stream, keeps its
progress in a checkpoint folder, and runs with ``availableNow`` so a
scheduler can start it, let it drain what has landed, and stop it; a
later start resumes from the checkpoint without repeating or losing rows.
"""

__all__ = [
           
           ]
