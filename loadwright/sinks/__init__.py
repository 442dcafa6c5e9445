"""Writers: target tables (Spark catalog or JDBC), CSV exports and the audit log."""
