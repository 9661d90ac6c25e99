"""The marts, data checks, reports, the daily job, the incremental mart and the return-risk model."""
