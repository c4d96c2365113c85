"""Column expressions. They are all Spark built-ins, so no Python runs on executors."""
