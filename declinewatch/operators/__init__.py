"""DataFrame-to-DataFrame transforms; each works unchanged on batch and streaming input."""
