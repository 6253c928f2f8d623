import sys

from giftferry.cli import main

sys.exit(main())
