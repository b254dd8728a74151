"""DataFrame operators: alignment, classification, reshaping, audits and estimates."""
