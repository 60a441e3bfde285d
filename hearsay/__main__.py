"""Entry point for ``python -m hearsay`` and for ``spark-submit``."""

from hearsay.cli import main

if __name__ == "__main__":
    main()
