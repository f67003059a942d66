"""Schema-validated readers for logs, text dumps and SQL databases."""
