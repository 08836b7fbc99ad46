"""Batch jobs that read from and write to a workspace, in dependency order."""
