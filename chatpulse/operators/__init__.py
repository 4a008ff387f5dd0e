"""DataFrame-to-DataFrame operators: signals, alerts, cleaning, corpora, scoring, training."""
