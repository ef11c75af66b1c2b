"""Entry point for ``python -m ludolens`` and ``spark-submit``."""

from ludolens.cli import main

if __name__ == "__main__":
    main()
