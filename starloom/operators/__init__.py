"""DataFrame operators of the load: cursors, dedupe, keys, merges and star joins."""
