"""Writers: table versions, the command outbox, reports and per-claim files."""
