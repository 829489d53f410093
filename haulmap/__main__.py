"""The entry point for ``python -m haulmap`` and ``spark-submit``."""

from haulmap.cli import main

if __name__ == "__main__":
    main()
