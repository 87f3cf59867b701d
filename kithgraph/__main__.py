"""Entry point for ``python -m kithgraph`` and ``spark-submit``."""

from kithgraph.cli import main

if __name__ == "__main__":
    main()
