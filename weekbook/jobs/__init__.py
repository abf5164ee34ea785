"""Batch jobs that read an input directory, write to an output directory and return control totals.

If no output directory is given, a job creates one under the session's shared checkpoint directory.
Rerunning a job with the same directory overwrites its outputs.
"""
