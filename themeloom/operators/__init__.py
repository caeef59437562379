"""DataFrame transformations, independent of storage paths. Concepts are always processed by key, never in a loop."""
