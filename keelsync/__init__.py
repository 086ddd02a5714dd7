"""Quality-gated incremental table sync, reconciliation and audience splits on Spark."""
