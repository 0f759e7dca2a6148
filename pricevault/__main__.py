from pricevault.cli import main

raise SystemExit(main())
