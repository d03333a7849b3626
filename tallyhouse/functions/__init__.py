"""Column expressions that standardise raw text. They use only Spark built-ins and never raise on invalid input."""
