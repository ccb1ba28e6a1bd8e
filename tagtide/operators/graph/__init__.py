"""Graph algorithms as iterative joins, checkpointed to shared storage to truncate lineage."""
