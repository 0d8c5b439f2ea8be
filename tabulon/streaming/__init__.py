"""Structured Streaming versions of the jobs, using file sources.

Each `keep_*` and `append_*` function watches an input directory and owns a separate output directory for its
result, checkpoints and any side output. It returns after processing all available input, unless its
`TriggerConfig` sets an interval. When rerun with the same directories, it resumes from its checkpoints
without double counting.
"""
