"""Entry point for running the package with ``python -m weftworks`` or ``spark-submit``."""

from weftworks.cli import main

if __name__ == "__main__":
    main()
