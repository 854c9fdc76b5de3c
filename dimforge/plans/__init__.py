"""The brokerage warehouse: table loads, incremental batches, reports and audits."""
