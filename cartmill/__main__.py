from cartmill.cli import main

raise SystemExit(main())
