"""Entry point for ``python -m dimsync``."""

from dimsync.cli import main

if __name__ == "__main__":
    main()
