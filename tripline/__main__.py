"""``python -m tripline``: see ``tripline.cli``."""

from tripline.cli import main

if __name__ == "__main__":
    main()
