"""DataFrame-to-DataFrame operators over match documents and player rows."""
