"""DataFrame operators: the rollup, data checks, request handling, serving, loads, estimates."""
