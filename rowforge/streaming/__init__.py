"""Structured Streaming and incremental versions of the retail and scoring jobs.

Every stream keeps its progress (offsets, state) in a checkpoint folder under the run's
output folder, so stopping and re-running a job with the same ``out_dir`` resumes
where it stopped: no line is lost and none is counted twice.
"""
