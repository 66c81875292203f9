"""Multi-step batch pipelines that read from input paths and persist their outputs."""
