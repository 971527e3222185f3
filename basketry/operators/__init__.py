"""DataFrame transformations: mining algorithms and the operators that consume their results."""
