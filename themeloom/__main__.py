from themeloom.cli import main

main()
