"""Models trained on the shop's history. Those with a ``cutoff`` train only on data before that UTC date."""
