from shoptide.cli import main

main()
