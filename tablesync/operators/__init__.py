"""Publication rules, implemented as DataFrame transformations over all datasets."""
