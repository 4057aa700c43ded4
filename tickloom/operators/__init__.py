"""DataFrame transformations over trades, messages, file lines and run logs."""
