"""Storage layer: scratch space, transactional tables and the audit log."""
