"""DataFrame-to-DataFrame operators: text, pre-counted terms, series, selection, models, evaluation."""
